-- Versioned device attributes with validity intervals.
WITH daily AS (
    SELECT * FROM (
        SELECT user_pseudo_id, occurrence_date, device.category AS device_category, geo.country AS country,
               privacy_info.is_ads_personalization_allowed AS ads_personalization,
               row_number() OVER (PARTITION BY user_pseudo_id, occurrence_date
                   ORDER BY last_updated_date DESC, user_info.last_active_timestamp DESC NULLS LAST,
                            -- ties: the greatest remaining state, NULL lowest
                            device.category DESC NULLS LAST, geo.country DESC NULLS LAST,
                            privacy_info.is_ads_personalization_allowed DESC NULLS LAST) AS rn
        FROM ga_users) WHERE rn = 1
),
marked AS (
    SELECT *, lag(device_category) OVER w AS pc, lag(country) OVER w AS pco, lag(ads_personalization) OVER w AS pa,
           row_number() OVER w AS k
    FROM daily WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY occurrence_date)
),
versions AS (
    SELECT user_pseudo_id, CAST(strptime(occurrence_date, '%Y%m%d') AS DATE) AS valid_from,
           device_category, country, ads_personalization
    FROM marked
    WHERE k = 1 OR device_category IS DISTINCT FROM pc OR country IS DISTINCT FROM pco
       OR ads_personalization IS DISTINCT FROM pa
)
SELECT user_pseudo_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_pseudo_id ORDER BY valid_from) AS valid_to,
       device_category, country, ads_personalization
FROM versions

"""End-to-end jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

`data_dir` is the folder holding the exports: `ga_events` (a union table or a folder of
`events_YYYYMMDD` shards), `ga_users` and `item_catalog`.
"""

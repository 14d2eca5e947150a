"""DataFrame -> DataFrame operators: the fact extraction, reports, checks and analytics."""

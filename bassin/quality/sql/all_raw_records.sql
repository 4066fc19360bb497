SELECT 'benefits' AS source_name, * FROM benefits_raw
UNION ALL SELECT 'offers', * FROM offers_raw
UNION ALL SELECT 'jobseekers', * FROM jobseekers_raw
UNION ALL SELECT 'population', * FROM population_raw

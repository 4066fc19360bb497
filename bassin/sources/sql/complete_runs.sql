SELECT source_name, zone_code, run_date FROM api_responses
EXCEPT SELECT source_name, zone_code, run_date FROM collection_resume_plan

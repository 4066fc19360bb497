SELECT *,
       if(source_name <> 'population' AND page_limit = 1, 'probe', 'page') AS request_kind,
       if(source_name = 'population', page_number, page_offset) AS page_ref,
       CASE WHEN http_status = 200 AND json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS answer
FROM api_responses
WHERE source_name IN ('benefits', 'offers', 'jobseekers', 'population')
  AND query_year BETWEEN if(source_name = 'population', 2020, 1995) AND year(run_date)

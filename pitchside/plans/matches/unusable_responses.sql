SELECT response_id, requested_at, status_code,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'malformed_body'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed_body'
         WHEN coalesce(json_type(body, '$.response'), 'NULL') = 'NULL' THEN 'no_fixture_list'
         WHEN json_type(body, '$.response') <> 'ARRAY' THEN 'malformed_body'
         WHEN json_array_length(body, '$.response') = 0 THEN 'no_fixtures' END AS reason
FROM api_responses
WHERE reason IS NOT NULL

-- Typed fields of the details JSON and a compact summary; invalid JSON gives NULLs.
WITH d AS (
  SELECT change_id, house_id, details,
         coalesce(json_valid(details) AND starts_with(trim(details), '{') AND NOT regexp_matches(details, ',\s*[}\]]'), false) AS ok
  FROM listing_versions
), f AS (
  SELECT change_id, house_id, ok,
         CASE WHEN ok THEN try_cast(json_extract(details, '$.area_m2') AS INTEGER) END AS area_m2,
         CASE WHEN ok THEN json_extract_string(details, '$.source') END AS source,
         CASE WHEN ok THEN try_cast(json_extract(details, '$.viewings') AS INTEGER) END AS viewings,
         CASE WHEN ok THEN json_extract_string(details, '$.agent.office') END AS agent_office
  FROM d
)
SELECT change_id, area_m2, source, viewings, agent_office,
       CASE WHEN ok THEN '{"house_id":' || house_id
                         || coalesce(',"area_m2":' || area_m2, '')
                         || coalesce(',"source":' || to_json(source), '') || '}' END AS summary
FROM f

SELECT *,
       coalesce(value_v2, value_v1, value_v0) AS value_current,
       CASE WHEN value_v2 IS NOT NULL THEN 'V2'
            WHEN value_v1 IS NOT NULL THEN 'V1'
            WHEN value_v0 IS NOT NULL THEN 'V0' END AS revision
FROM join_revisions

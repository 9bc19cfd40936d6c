-- One row per tag of each change with its position and the list size.
WITH t AS (
  SELECT change_id, tags, unnest(range(1, len(tags) + 1)) AS pos FROM listing_versions WHERE len(tags) > 0
)
SELECT change_id, CAST(pos AS INTEGER) AS pos, lower(tags[pos]) AS tag, CAST(len(tags) AS INTEGER) AS n_tags FROM t

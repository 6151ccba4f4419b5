WITH typed AS (
  SELECT regexp_replace(upper(replace(regexp_replace(Id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ß', 'SS')),
                        '[[:punct:]]', '', 'g') AS x_id, count(*) AS forms
  FROM order_entries GROUP BY 1
)
SELECT t.x_id AS TypedId, s.x_id AS SuggestedId, t.forms, s.forms AS suggested_forms
FROM typed t JOIN typed s ON s.forms >= 10 * t.forms AND t.x_id <> s.x_id AND abs(length(t.x_id) - length(s.x_id)) <= 1
WHERE t.x_id <> '' AND regexp_full_match(s.x_id, '[A-Z]+')
  -- Some place from which on the texts agree after one character was inserted, removed, replaced or swapped.
  AND len(list_filter(range(1, greatest(length(t.x_id), length(s.x_id)) + 1), lambda i:
    substr(t.x_id, 1, i - 1) = substr(s.x_id, 1, i - 1)
    AND (substr(t.x_id, i + 1) = substr(s.x_id, i) OR substr(t.x_id, i) = substr(s.x_id, i + 1) OR substr(t.x_id, i + 1) = substr(s.x_id, i + 1)
         OR substr(t.x_id, i, 1) = substr(s.x_id, i + 1, 1) AND substr(t.x_id, i + 1, 1) = substr(s.x_id, i, 1)
            AND substr(t.x_id, i + 2) = substr(s.x_id, i + 2)))) > 0

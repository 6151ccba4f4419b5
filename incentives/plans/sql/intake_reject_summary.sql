WITH fields AS (SELECT unnest(['Id', 'Name', 'Surname', 'ClientName', 'ClientSurname', 'ClientEmail', 'OrderValue', 'any'])
           AS field)
SELECT field,
       (SELECT count(*) FROM validated v
        WHERE CASE WHEN fields.field = 'any' THEN len(v.errors) > 0 ELSE list_contains(v.errors, fields.field) END)
       AS entries
FROM fields

-- The data lines of the plain files among the unpacked deliveries. An empty field is ''.
SELECT kind, bundle, member,
       string_split(line, CASE kind WHEN 'snapshot' THEN '|^' WHEN 'history' THEN '^' ELSE ',' END) AS f
FROM (SELECT kind, bundle, member, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM staged_files)
WHERE line <> ''

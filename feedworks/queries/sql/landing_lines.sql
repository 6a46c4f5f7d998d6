-- The data lines of the plain comma files in the landing store. An empty field is null.
SELECT path, [nullif(field, '') FOR field IN string_split(line, ',')] AS f
FROM (SELECT path, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM landing_files WHERE path LIKE '%.csv')
WHERE line <> ''

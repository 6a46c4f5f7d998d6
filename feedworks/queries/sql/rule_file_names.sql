SELECT bundle, member, string_split(member, '/')[-1] AS file_name,
       CASE WHEN NOT ends_with(lower(file_name), '.csv') THEN 'bad_type'
            WHEN regexp_full_match(file_name[:-5], '[[:alnum:]]{4}_2\d{3}[01]\d[0-3]\d(_GDS|_\d\d)?') THEN 'valid'
            ELSE 'bad_name' END AS name_status,
       CASE WHEN name_status = 'valid' THEN file_name[:4] END AS owner_cd,
       CASE WHEN name_status = 'valid' THEN CASE file_name[14:-5] WHEN '' THEN 'A' WHEN '_GDS' THEN 'G' ELSE 'Q' END END
           AS file_type
FROM staged_files
WHERE kind = 'rules'

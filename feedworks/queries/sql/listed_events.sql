-- The complete events of the present files that a winning manifest lists.
-- uses: dated_events, manifest_data_files
SELECT * FROM dated_events
WHERE is_complete AND file_path IN (SELECT file_path FROM manifest_data_files WHERE present AND feed = 'standard_feed')

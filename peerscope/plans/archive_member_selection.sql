SELECT file_path, received_at,
       CASE WHEN is_zip THEN list_filter(member_names, lambda m: lower(m) LIKE '%.csv')[1] END AS chosen_member,
       CASE WHEN NOT is_zip THEN 'csv'
            WHEN list_filter(member_names, lambda m: lower(m) LIKE '%.csv')[1] IS NOT NULL THEN 'member'
            ELSE 'error' END AS outcome
FROM landing_files

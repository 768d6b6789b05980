SELECT narrative_id,
       regexp_replace(replace(replace(replace(replace(replace(narrative, '—', '-'), '–', '-'), '’', ''''), '“', '"'), '”', '"'),
                      '[^\x{00}-\x{FF}]', '?', 'g') AS safe_text
FROM audit_narratives

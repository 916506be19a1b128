SELECT text,
    CASE WHEN regexp_full_match(
        text, '\s*\[\s*((''[^'']*''|"[^"]*"|-?\d+)\s*(,\s*(''[^'']*''|"[^"]*"|-?\d+)\s*)*)?\]\s*'
    ) THEN [if(x[1] IN ('''', '"'), x[2:-2], x) FOR x IN regexp_extract_all(text, '''[^'']*''|"[^"]*"|-?\d+')]
    ELSE [text] END AS items
FROM (SELECT violation_type AS text FROM violations UNION SELECT offence_code FROM violations)

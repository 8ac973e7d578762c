SELECT cig, id_aggiudicazione, flag AS asta_elettronica, IF(flag IS NULL, text, NULL) AS rejected_text
FROM (SELECT DISTINCT *, asta_elettronica AS text,
             CASE WHEN text IS NULL OR text IN ('0', '0.0') THEN 0 WHEN text IN ('1', '1.0') THEN 1 END AS flag
      FROM raw_awards)

SELECT *, epoch(award_time - notice_time) / 86400 AS days_to_award
FROM (SELECT DISTINCT cig, parsed AS notice_time FROM raw_notices JOIN valid_dates ON date_text = data_pubblicazione)
JOIN (SELECT DISTINCT cig, id_aggiudicazione, parsed AS award_time
      FROM raw_awards JOIN valid_dates ON date_text = data_aggiudicazione_definitiva) USING (cig)
WHERE days_to_award BETWEEN 0 AND 180

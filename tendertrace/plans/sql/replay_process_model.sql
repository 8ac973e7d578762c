-- The activities are the letters a to l, in lifecycle order. Each parallel branch is checked without the others.
WITH spelled AS (
    SELECT case_id, string_agg(coalesce(chr(96 + life_rank::INT), '?'), '' ORDER BY position) AS letters
    FROM ordered_events LEFT JOIN lifecycle USING (event_name) GROUP BY case_id
)
SELECT oggetto_principale_contratto, count(*) AS n_cases,
       count(*) FILTER (letters SIMILAR TO 'a+[bc]*d[bc]*(e[fghij]*kl?)?'
                        AND NOT regexp_matches(letters, 'b.*b|c.*c|j.*j')
                        AND regexp_replace(letters, '[^hi]', '', 'g') SIMILAR TO '(hi)*') AS n_accepted,
       n_accepted / n_cases AS fitness
FROM spelled JOIN (SELECT DISTINCT case_id, oggetto_principale_contratto FROM saved_log) USING (case_id)
WHERE oggetto_principale_contratto IS NOT NULL
GROUP BY oggetto_principale_contratto

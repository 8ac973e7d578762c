WITH ranked AS (
    SELECT trace, row_number() OVER ranking AS trace_rank, 5 * sum(count(*)) OVER ranking >= 4 * sum(count(*)) OVER () AS enough
    FROM case_traces GROUP BY trace WINDOW ranking AS (ORDER BY count(*) DESC, trace)
)
SELECT case_id, event_name, event_timestamp, trace_rank
FROM ordered_events JOIN case_traces USING (case_id) JOIN ranked USING (trace)
WHERE trace_rank <= (SELECT min(trace_rank) FROM ranked WHERE enough)

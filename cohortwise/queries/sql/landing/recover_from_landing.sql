select
    document_id, event_id, operation, source_version, source_file, source_file_row_number, load_run_id,
    count(question_code) as fact_row_count,
    count(*) filter (is_adverse_response) as adverse_row_count
from {winning_events:recovered_deliveries}
left join {response_fact:recovered_deliveries} using (document_id)
group by all

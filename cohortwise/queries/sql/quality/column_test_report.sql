with tested as (
    select 'response_fact' as model, 'trust_id' as column_name, 'not_null' as test_name,
        count(*) - count(trust_id) as failures from {response_fact}
    union all select 'response_fact', 'school_id', 'not_null', count(*) - count(school_id) from {response_fact}
    union all select 'response_fact', 'question_code', 'not_null', count(*) - count(question_code) from {response_fact}
    union all select 'school_trend', 'survey_period', 'not_null', count(*) - count(survey_period) from {school_trend}
    union all select 'typed_changes', 'source_version', 'not_null', count(*) - count(source_version)
        from {typed_changes}
    union all select 'load_runs', 'batch_id', 'not_null', count(*) - count(batch_id) from load_runs
    union all select 'typed_changes', 'event_id', 'unique', count(event_id)
        from (select event_id from {typed_changes} group by all having count(*) > 1)
    union all select 'latest_submissions', 'document_id', 'unique', count(document_id)
        from (select document_id from {latest_submissions} group by all having count(*) > 1)
    union all select 'latest_submissions', 'event_id', 'unique', count(event_id)
        from (select event_id from {latest_submissions} group by all having count(*) > 1)
    union all select 'load_runs', 'run_id', 'unique', count(run_id)
        from (select run_id from load_runs group by all having count(*) > 1)
    union all select 'typed_changes', 'operation', 'accepted_values', count(distinct operation)
        from {typed_changes} where operation not in ('upsert', 'delete')
    union all select 'typed_changes', 'region', 'accepted_values', count(distinct region)
        from {typed_changes} where region <> 'uk'
    union all select 'load_runs', 'status', 'accepted_values', count(distinct status)
        from load_runs where status not in ('RUNNING', 'SUCCEEDED', 'FAILED')
    union all select 'indicator_catalog', 'direction', 'accepted_values', count(distinct direction)
        from indicator_catalog where direction <> 'higher_is_worse'
    union all select 'response_fact', 'question_code', 'relationships', count(question_code)
        from {response_fact} anti join indicator_catalog using (question_code)
    union all select 'indicator_answer_dim', 'question_code', 'relationships', count(question_code)
        from {indicator_answer_dim} anti join indicator_catalog using (question_code)
)
select *, failures = 0 as passed from tested

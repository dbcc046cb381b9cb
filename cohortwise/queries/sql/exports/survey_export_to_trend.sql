with answers as (
    select distinct
        document_id, trust_id, school_id, school_classification, survey_period, question_code,
        nullif(nullif(cell, ''), 'null') as given
    from (
        select
            export_file, record_number, nullif(trimmed[3], '') as school_classification,
            unnest(range((select max(source_position) + 1 from indicator_catalog))) as source_position,
            unnest(trimmed) as cell
        from {accepted_responses}
    )
    join indicator_catalog using (source_position)
    join {export_identity_assignment} using (export_file, record_number)
)
select
    trust_id, school_id, school_classification, survey_period, answers.question_code,
    count(*) as eligible_submission_count,
    count(given) as answered_response_count,
    count(*) - count(given) as missing_response_count,
    count(*) filter (is_adverse_answer) as adverse_response_count,
    (20000 * adverse_response_count + count(given)) // nullif(2 * count(given), 0) / 10000 as adverse_response_rate
from answers
left join {indicator_answer_dim} as scale
    on scale.question_code = answers.question_code and lower(scale.answer_value) = lower(given)
group by trust_id, school_id, school_classification, survey_period, answers.question_code

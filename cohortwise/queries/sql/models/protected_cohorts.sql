with counted as (
    select
        trust_id, school_id, survey_period, question_code,
        list(distinct school_classification) filter (school_classification is not null) as classifications,
        count(distinct document_id) as eligible,
        count(answer_value) as answered,
        count(*) filter (not is_answered) as missing,
        count(*) filter (is_adverse_response) as adverse
    from {reportable_fact}
    group by all
)
select
    trust_id, school_id, survey_period, question_code,
    if(len(classifications) = 1, classifications[1], 'Mixed source classifications') as school_classification,
    eligible as eligible_submission_count,
    answered as answered_response_count,
    missing as missing_response_count,
    eligible < 10 as is_suppressed,
    if(is_suppressed, null, adverse) as adverse_response_count,
    (20000 * adverse_response_count + answered) // nullif(2 * answered, 0) / 10000 as adverse_response_rate,
    if(is_suppressed, null, (20000 * missing + eligible) // (2 * eligible) / 10000) as missing_response_rate,
    if(is_suppressed, 'suppressed', if(missing_response_rate >= 0.2, 'limited', 'adequate')) as coverage_status
from counted

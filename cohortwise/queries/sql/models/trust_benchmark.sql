select
    trust_id, survey_period, question_code,
    count(distinct school_id) as school_count,
    count(distinct document_id) as trust_eligible_submission_count,
    count(answer_value) as trust_answered_response_count,
    if(trust_eligible_submission_count < 10, null, count(*) filter (is_adverse_response))
        as trust_adverse_response_count,
    (20000 * trust_adverse_response_count + count(answer_value)) // nullif(2 * count(answer_value), 0) / 10000
        as trust_adverse_response_rate
from {reportable_fact}
group by trust_id, survey_period, question_code

-- Here and elsewhere, (20000 * n + d) // (2 * d) is n / d in ten-thousandths, rounded half up.
select
    trust_id, school_id, school_classification, survey_period, question_code,
    count(distinct document_id) as eligible_submission_count,
    count(answer_value) as answered_response_count,
    count(*) filter (not is_answered) as missing_response_count,
    count(*) filter (is_adverse_response) as adverse_response_count,
    (20000 * adverse_response_count + answered_response_count) // nullif(2 * answered_response_count, 0) / 10000
        as adverse_response_rate
from {response_fact}
group by trust_id, school_id, school_classification, survey_period, question_code

select
    trust_id, school_id, school_classification, survey_period, question_code, answered_response_count,
    lag(adverse_response_rate) over series as previous_rate,
    adverse_response_rate,
    (10000 * (adverse_response_rate - previous_rate))::int / 10000 as rate_change
from {school_trend}
where trust_id is not null and school_id is not null and survey_period is not null
window series as (partition by trust_id, school_id, school_classification, question_code order by survey_period)
qualify rate_change > 0

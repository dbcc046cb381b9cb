with answers as (
    select answer_value, answer_display_order, is_suppressed, response_count, sum(response_count) over () as total
    from {response_distribution}
    where trust_id = 'trust_north' and school_id = 'school_001'
        and question_code = 'feels_low' and survey_period = '2025_summer'
)
select
    * exclude (total),
    coalesce(response_count, 0) as answered_response_count,
    (20000 * response_count + total) // (2 * total) / 10000 as response_rate
from answers

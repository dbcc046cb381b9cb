with answers as (
    select
        trust_id, survey_period, question_code, answer_value,
        min(answer_display_order) as answer_display_order,
        bool_or(is_suppressed) as is_suppressed,
        sum(response_count)::bigint as response_count
    from {response_distribution}
    group by all
)
select
    answers.*,
    coalesce(response_count, 0) as answered_response_count,
    if(is_suppressed, null, (20000 * response_count + total) // (2 * total) / 10000) as response_rate
from answers
join (select trust_id, survey_period, question_code, sum(response_count) as total from answers group by all)
    using (trust_id, survey_period, question_code)

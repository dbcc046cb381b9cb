with series as (
    select
        trust_id, school_id, question_code, survey_period,
        answered_response_count as answered, adverse_response_count as adverse,
        row_number() over (partition by trust_id, school_id, question_code order by sort_position desc) as age
    from {indicator_analysis}
    join {survey_periods} using (survey_period)
    where adverse_response_rate is not null
),
elevated as (
    select *, age - row_number() over (partition by trust_id, school_id, question_code order by age) as run
    from series
    where 5 * adverse >= answered
)
select
    trust_id, school_id, question_code,
    arg_max(survey_period, age) as first_period,
    arg_min(survey_period, age) as last_period,
    count(*) as period_count,
    sum(answered)::bigint as answered_response_count,
    sum(adverse)::bigint as adverse_response_count,
    (20000 * sum(adverse) + sum(answered)) // (2 * sum(answered)) / 10000 as pooled_rate,
    min(age) = 1 as is_ongoing
from elevated
group by trust_id, school_id, question_code, run
having count(*) >= 3

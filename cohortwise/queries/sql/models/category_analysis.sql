with counted as (
    select
        trust_id, school_id, survey_period, category_code, category_label,
        list(distinct school_classification) filter (school_classification is not null) as classifications,
        count(distinct document_id) as eligible,
        count(distinct question_code) as indicator_count,
        count(*) as asked,
        count(answer_value) as answered,
        count(*) filter (is_adverse_response) as adverse
    from {reportable_fact}
    group by all
),
protected as (
    select
        *,
        if(eligible < 10, null, adverse) as shown,
        (20000 * shown + answered) // nullif(2 * answered, 0) as points,
        (sum(answered) over trust)::bigint as trust_answered,
        if(sum(eligible) over trust < 10, null, sum(adverse) over trust)::bigint as trust_shown,
        (20000 * trust_shown + trust_answered) // nullif(2 * trust_answered, 0) as trust_points
    from counted
    window trust as (partition by trust_id, survey_period, category_code)
)
select
    trust_id, school_id, survey_period, category_code, category_label,
    if(len(classifications) = 1, classifications[1], 'Mixed source classifications') as school_classification,
    eligible as eligible_submission_count,
    indicator_count,
    answered as answered_question_response_count,
    asked - answered as missing_question_response_count,
    eligible < 10 as is_suppressed,
    shown as adverse_question_response_count,
    points / 10000 as adverse_question_response_rate,
    if(is_suppressed, null, (20000 * (asked - answered) + asked) // (2 * asked) / 10000)
        as missing_question_response_rate,
    trust_answered as trust_answered_question_response_count,
    trust_shown as trust_adverse_question_response_count,
    trust_points / 10000 as trust_adverse_question_response_rate,
    lag(shown) over series as previous_adverse_question_response_count,
    lag(answered) over series as previous_answered_question_response_count,
    lag(points) over series / 10000 as previous_adverse_question_response_rate,
    (points - lag(points) over series) / 100 as period_change_pp,
    (points - trust_points) / 100 as trust_gap_pp
from protected
join {survey_periods} using (survey_period)
window series as (partition by trust_id, school_id, category_code order by sort_position)

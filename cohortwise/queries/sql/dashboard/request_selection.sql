with menus as (
    select
        trust_id,
        list(option_value order by sort_position) filter (option_kind = 'school') as schools,
        list(option_value order by sort_position) filter (option_kind = 'period') as periods,
        list(option_value order by sort_position) filter (option_kind = 'category') as categories,
        list(option_value order by sort_position) filter (option_kind = 'question') as questions,
        list(parent_category order by sort_position) filter (option_kind = 'question') as parents
    from {filter_options}
    group by trust_id
),
defaulted as (
    select
        *,
        coalesce(
            category_code,
            parents[list_position(questions, question_code)],
            if(list_contains(categories, 'mood'), 'mood', categories[1])
        ) as category,
        coalesce(period_from, periods[1]) as first_period,
        coalesce(period_to, periods[-1]) as last_period
    from dashboard_requests
    left join menus using (trust_id)
),
judged as (
    select
        *,
        [code for code, place in questions if parents[place] = category] as choices,
        case
            when not regexp_full_match(school_id, 'school_\d{3,}')
                or not regexp_full_match(category_code, '[a-z0-9_]{1,80}')
                or not regexp_full_match(question_code, '[a-z0-9_]{1,80}')
                or not regexp_full_match(period_from, '\d{4}_[a-z]+')
                or not regexp_full_match(period_to, '\d{4}_[a-z]+') then 'malformed'
            when periods is null then 'no_data'
            when not list_contains(categories, category) then 'unknown_category'
            when not list_has_all(periods, [first_period, last_period]) then 'unknown_period'
            when list_position(periods, first_period) > list_position(periods, last_period) then 'reversed_periods'
            when not list_contains(schools, school_id) then 'unknown_school'
            else 'ok'
        end as outcome
    from defaulted
)
select
    request_id, trust_id, outcome,
    if(outcome = 'ok', school_id, null) as school_id,
    if(outcome = 'ok', category, null) as category_code,
    case
        when outcome <> 'ok' then null
        when list_contains(choices, question_code) then question_code
        when list_contains(choices, 'feels_low') then 'feels_low'
        else choices[1]
    end as question_code,
    if(outcome = 'ok', first_period, null) as period_from,
    if(outcome = 'ok', last_period, null) as period_to
from judged

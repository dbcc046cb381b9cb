with panel_rows as (
    select
        'trend' as panel, trust_id, school_id, survey_period, question_code as subject,
        answered_response_count as answered, null as answer_value
    from {indicator_analysis}
    union all
    select 'category', trust_id, school_id, survey_period, category_code, 0, null from {category_analysis}
    union all
    select 'distribution', trust_id, school_id, survey_period, question_code, 0, answer_value
    from {response_distribution}
    union all
    select 'contribution', trust_id, school_id, survey_period, category_code, 0, null from {change_drivers}
),
wanted as (
    select
        request_id, trust_id, school_id, closing.sort_position as last_position,
        unnest(['trend', 'category', 'distribution', 'contribution']) as panel,
        unnest([question_code, category_code, question_code, category_code]) as subject,
        unnest([opening.sort_position, opening.sort_position, closing.sort_position, closing.sort_position])
            as first_position
    from {request_selection}
    join {survey_periods} as opening on opening.survey_period = period_from
    join {survey_periods} as closing on closing.survey_period = period_to
)
select
    request_id, wanted.trust_id,
    count(*) filter (seen.panel = 'trend') as trend_rows,
    coalesce(sum(answered), 0)::bigint as trend_answered,
    count(*) filter (seen.panel = 'category') as category_rows,
    count(distinct answer_value) as distribution_rows,
    least(count(*) filter (seen.panel = 'contribution'), 100) as driver_rows,
    max(logical_event_count) as logical_event_count
from wanted
join {data_freshness} using (trust_id)
left join (select * from panel_rows join {survey_periods} using (survey_period)) as seen
    on seen.trust_id = wanted.trust_id and seen.panel = wanted.panel and seen.subject = wanted.subject
    and seen.school_id = coalesce(wanted.school_id, seen.school_id)
    and seen.sort_position between first_position and last_position
group by request_id, wanted.trust_id

with periods as (
    select survey_period, string_split(survey_period, '_') as pieces, count(*) as submission_count
    from {current_submissions}
    where survey_period is not null
    group by survey_period
)
select
    survey_period,
    try_cast(regexp_extract(pieces[1], '^[+-]?\d+$') as int) as period_year,
    coalesce(list_position(['winter', 'spring', 'summer', 'autumn'], lower(pieces[2])), 5)::int as season_rank,
    (row_number() over (order by period_year nulls last, season_rank, survey_period))::int as sort_position,
    upper(pieces[2][1]) || pieces[2][2:] || ' ' || pieces[1] as period_label,
    submission_count
from periods

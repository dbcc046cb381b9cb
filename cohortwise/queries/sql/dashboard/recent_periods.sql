select
    survey_period,
    sort_position as period_position,
    printf('%010d %d %s', period_year, season_rank, survey_period) as sort_text
from {survey_periods}
where sort_text between '0000002024 2 2024_spring' and '0000002025 3 2025_summer'

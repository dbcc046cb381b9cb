select
    trust_id, school_id, question_code,
    (row_number() over (
        partition by trust_id
        order by abs(category_change_contribution_pp) desc nulls last, school_id, question_code
    ))::int as sort_position,
    is_suppressed, adverse_response_rate, previous_adverse_response_rate, indicator_change_pp, category_change_pp,
    category_change_contribution_pp, driver_rank
from {change_drivers}
where category_code = 'mood' and survey_period = '2025_summer'
qualify sort_position <= 100

select
    trust_id, school_id, question_code,
    (row_number() over (
        partition by trust_id
        order by trust_gap_pp desc nulls last, period_change_pp desc nulls last, school_id, question_code
    ))::int as sort_position,
    category_label, indicator_label, adverse_response_rate, trust_adverse_response_rate, trust_gap_pp,
    period_change_pp, answered_response_count
from {indicator_analysis}
where survey_period = '2025_summer' and not is_suppressed

select
    question_code, driver_rank, category_label, indicator_label, adverse_response_rate,
    previous_adverse_response_rate, indicator_change_pp, category_change_pp, category_change_contribution_pp,
    interpretation_note
from {change_drivers}
join indicator_catalog using (question_code, category_code, indicator_label)
where (trust_id, school_id, category_code, survey_period) = ('trust_north', 'school_001', 'mood', '2025_summer')

select
    trust_id, school_id, survey_period, question_code,
    earlier.eligible_submission_count as old_eligible_count,
    later.eligible_submission_count as new_eligible_count,
    earlier.adverse_response_rate as old_adverse_rate,
    later.adverse_response_rate as new_adverse_rate,
    earlier.coverage_status as old_coverage_status,
    later.coverage_status as new_coverage_status,
    (10000 * (new_adverse_rate - old_adverse_rate))::int / 100 as restatement_pp
from {protected_cohorts:last_build_deliveries} as earlier
left join {protected_cohorts} as later using (trust_id, school_id, survey_period, question_code)
where (old_eligible_count, old_adverse_rate, old_coverage_status)
    is distinct from (new_eligible_count, new_adverse_rate, new_coverage_status)

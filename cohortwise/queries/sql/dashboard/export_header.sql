select
    'school_id,school_classification,survey_period,category_code,question_code,indicator_label,'
    || 'eligible_submission_count,answered_response_count,missing_response_count,is_suppressed,'
    || 'adverse_response_count,adverse_response_rate,previous_adverse_response_rate,period_change_pp,'
    || 'trust_adverse_response_rate,trust_gap_pp,coverage_status,movement_status,interpretation_note' as header

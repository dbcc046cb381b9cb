select fact.*, question.category_code, question.category_label
from {response_fact} as fact
join indicator_catalog as question using (question_code)
where trust_id is not null and school_id is not null and survey_period is not null
    and question.scale_code in (select scale_code from answer_scales)

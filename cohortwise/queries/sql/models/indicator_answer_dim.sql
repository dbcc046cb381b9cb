select
    question_code, answer_value, indicator_label, category_code, category_label, direction, interpretation_note,
    answer_display_order, is_adverse_answer
from indicator_catalog
join answer_scales using (scale_code)

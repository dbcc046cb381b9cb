select
    document_id, question_code,
    if(earlier.is_answered is null, 'insert', if(later.is_answered is null, 'delete', 'update')) as change_type,
    earlier.school_id as old_school_id,
    later.school_id as new_school_id,
    earlier.answer_value as old_answer_value,
    later.answer_value as new_answer_value
from (from {response_fact:last_build_deliveries} except from {response_fact}) as earlier
full join (from {response_fact} except from {response_fact:last_build_deliveries}) as later
    using (document_id, question_code)

select
    final.*,
    case when final is distinct from two then 3 when two is distinct from one then 2 else 1 end as written_in_run
from {response_fact} as final
left join {response_fact:last_build_deliveries} as two
    on two.document_id = final.document_id and two.question_code = final.question_code
left join {response_fact:first_build_deliveries} as one
    on one.document_id = final.document_id and one.question_code = final.question_code

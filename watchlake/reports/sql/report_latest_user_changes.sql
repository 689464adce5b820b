SELECT row_number() OVER (ORDER BY changed_at DESC, edit_id DESC)::INT AS rank_no, edit_id,
       user_key, operation_type, changed_by, changed_at,
       if(operation_type = 'UPDATE', new_full_name || ' (antes: ' || old_full_name || ')',
          coalesce(new_full_name, old_full_name)) AS affected_user
FROM audit_user_history
QUALIFY rank_no <= 10

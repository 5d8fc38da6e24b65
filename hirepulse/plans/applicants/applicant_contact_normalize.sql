-- Normalised e-mail and phone keys per application, templates flagged.
SELECT id, user_id, job_id,
       CASE WHEN NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false) THEN CASE WHEN length(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) > 0 AND strpos(email, '@') > 0 THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END END AS email_key,
       CASE WHEN NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false) THEN CASE WHEN length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7 THEN regexp_replace(phone_number, '[^0-9]', '', 'g') END END AS phone_key,
       coalesce(first_name = 'firstName' AND last_name = 'lastName', false) AS is_template,
       CASE WHEN NOT coalesce(first_name = 'firstName' AND last_name = 'lastName', false) THEN regexp_replace(first_name, '^\s+|\s+$', '', 'g') || ' ' || regexp_replace(last_name, '^\s+|\s+$', '', 'g') END AS full_name
FROM application

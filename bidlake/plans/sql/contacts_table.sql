SELECT
    left(sha256(concat_ws('=', 'contacts_table', application_number)), 32)::UUID::VARCHAR AS unique_id,
    contact_name, contact_email, contact_phone, contact_phone_ext, contact_address1,
    contact_address2, contact_city, contact_state, contact_zip
FROM kept

SELECT
    row_id,
    -- Patching an empty object drops the null members, at any level.
    json_merge_patch('{}', to_json({
        row_id: row_id,
        application_number: application_number,
        form_version: form_version,
        quantity: quantity,
        billed_entity_name: billed_entity_name,
        contact_address1: contact_address1,
        contact_address2: contact_address2,
        rfp_documents: rfp_documents
    }))::VARCHAR AS row_json
FROM records

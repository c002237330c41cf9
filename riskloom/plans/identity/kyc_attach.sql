SELECT application_id, kyc_reference_id, name_from_kyc, dob_from_kyc,
       coalesce(k.kyc_status, 'PENDING') AS kyc_status,
       nullif(k.kyc_status, 'PENDING') = 'VERIFIED' AS kyc_verified,
       coalesce(k.address_verified, false) AS address_verified,
       coalesce(nullif(k.address_from_kyc, ''), 'Not provided') AS address_from_kyc
FROM (SELECT DISTINCT application_id FROM applications) a
LEFT JOIN (
    SELECT * FROM kyc_checks
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY verification_timestamp DESC, kyc_reference_id DESC) = 1
) k USING (application_id)

-- The highest revision of each application.
SELECT * FROM applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY revision DESC) = 1

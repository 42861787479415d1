-- reminder_effect: reference result in DuckDB SQL over the raw tables; every reminded appointment meets its twins.
WITH latest AS (
  SELECT * FROM appointment_history WHERE appointment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY appointment_id
    ORDER BY run_id DESC, batch_no DESC, row_hash DESC, age DESC, scholarship DESC, hipertension DESC, diabetes DESC,
             alcoholism DESC, handcap DESC, sms_received DESC, wait_days DESC, label DESC, gender_encoded DESC,
             appointment_weekday DESC) = 1
), usable AS (
  SELECT * FROM latest
  WHERE sms_received IN (0, 1) AND age + scholarship + hipertension + diabetes + alcoholism + handcap + wait_days
    + gender_encoded + appointment_weekday IS NOT NULL
), twins AS (
  SELECT r.appointment_id, avg(u.label) AS twin_rate
  FROM usable r JOIN usable u ON r.sms_received = 1 AND u.sms_received = 0 AND r.age = u.age AND r.scholarship = u.scholarship AND r.hipertension = u.hipertension AND r.diabetes = u.diabetes
    AND r.alcoholism = u.alcoholism AND r.handcap = u.handcap AND r.wait_days = u.wait_days
    AND r.gender_encoded = u.gender_encoded AND r.appointment_weekday = u.appointment_weekday
  GROUP BY r.appointment_id
), people AS (
  SELECT usable.*, twin_rate FROM usable LEFT JOIN twins USING (appointment_id)
)
SELECT wait_days, count(*) FILTER (WHERE sms_received = 1) AS reminded, count(*) FILTER (WHERE sms_received = 0) AS unreminded,
  avg(label) FILTER (WHERE sms_received = 1) AS reminded_miss_rate, avg(label) FILTER (WHERE sms_received = 0) AS unreminded_miss_rate,
  count(twin_rate) AS matched, avg(label) FILTER (WHERE twin_rate IS NOT NULL) AS matched_miss_rate, avg(twin_rate) AS twin_miss_rate
FROM people
GROUP BY wait_days HAVING count(*) FILTER (WHERE sms_received = 1) > 0
UNION ALL
SELECT NULL, count(*) FILTER (WHERE sms_received = 1) AS reminded, count(*) FILTER (WHERE sms_received = 0) AS unreminded,
  avg(label) FILTER (WHERE sms_received = 1) AS reminded_miss_rate, avg(label) FILTER (WHERE sms_received = 0) AS unreminded_miss_rate,
  count(twin_rate) AS matched, avg(label) FILTER (WHERE twin_rate IS NOT NULL) AS matched_miss_rate, avg(twin_rate) AS twin_miss_rate
FROM people

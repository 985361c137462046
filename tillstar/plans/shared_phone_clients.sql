-- Phones used by more than one client name.
{judged_feed},
{clean_feed}
SELECT phone, count(*) AS names, list_sort(list(name)) AS name_list FROM (
  SELECT DISTINCT phone, name FROM (
    SELECT client_phone AS phone, client_fname || ' ' || client_lname AS name FROM clean
    UNION ALL
    SELECT p.phone_number, c.first_name || ' ' || c.last_name FROM wh_client_phones p JOIN wh_clients c ON c.client_id = p.person_id)
  WHERE phone IS NOT NULL AND name IS NOT NULL)
GROUP BY phone HAVING count(*) >= 2

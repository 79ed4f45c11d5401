SELECT login, store_id, visit_date, first_event, last_event, n_checkins, n_checkouts, n_pairs,
       minutes, counted
FROM store_visits

-- All users in id order.
SELECT row_number() OVER (ORDER BY id) AS list_position, id, name, email, role,
       strftime(make_timestamp(epoch_us(last_login)), '%Y-%m-%d %H:%M') AS last_login_text
FROM app_users

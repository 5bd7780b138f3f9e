SELECT user_id, email, ['admin', 'moderator'] AS roles
FROM profiles p WHERE list_has_all(p.roles, ['admin', 'moderator'])

SELECT user_id, u.email, h.name AS permission, resource, action FROM holds h JOIN users u ON u.id = h.user_id

SELECT uid_a, uid_b, score FROM user_links

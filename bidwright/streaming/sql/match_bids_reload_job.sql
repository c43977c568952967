SELECT * FROM current_price_winners

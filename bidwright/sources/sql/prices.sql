SELECT pid, if(isfinite(price), price, NULL) AS price FROM bid_prices

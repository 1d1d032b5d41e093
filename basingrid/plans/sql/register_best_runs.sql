-- uses: promotions
SELECT * FROM promotions

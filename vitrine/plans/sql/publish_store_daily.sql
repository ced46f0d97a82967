-- needs: store_daily
SELECT * FROM store_daily

-- needs: demand
SELECT intercept, coef_store, coef_previous, train_rows FROM demand_fit

-- uses: sales as screened, outlier_flags
SELECT row_id, close_price, living_area, days_on_market, COLUMNS('_flag$'), is_clean FROM outlier_flags

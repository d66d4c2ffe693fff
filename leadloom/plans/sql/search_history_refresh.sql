-- uses: refreshed_ad_history
SELECT * EXCLUDE (place, platform, reach) FROM refreshed_ad_history WHERE platform = 'search'

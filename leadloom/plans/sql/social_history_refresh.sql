-- uses: refreshed_ad_history
SELECT * EXCLUDE (place, platform, engagements) FROM refreshed_ad_history WHERE platform = 'social'

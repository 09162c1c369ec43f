"""Declared schemas of all input tables. Timestamps are timezone-naive and represent UTC."""

SCHEMAS = {
    # One row per won auction. Rows with the same session_id are exact duplicates.
    "won_sessions": """
        session_id string, user_id string, dst string, d int,
        campaign_id string, line_item_id string, app_bundle_id string,
        device_type string, operating_system string, device string,
        city string, metro string, country string, utc_offset int, segment_ids array<string>,
        bid_request_time timestamp_ntz, impression_time timestamp_ntz,
        win_price_micros bigint, rpm_micros bigint,
        ad_events array<struct<
            ad_event_type: string, ad_event_time: timestamp_ntz, ad_event_parameters: string>>
    """,
    # Line items and their campaigns. A line item may appear more than once.
    "campaign_info": """
        dst string, line_item_id string, campaign_id string, campaign_name string,
        advertiser_name string, device_group string
    """,
    # Hourly delivery counters; aggregate_value1 is revenue and aggregate_value2 is cost.
    "delivery_buckets": """
        timeframe_start timestamp_ntz, dst string, external_line_item_id string,
        publisher_bundle_id string, event_type_id int, num_events bigint,
        aggregate_value1 bigint, aggregate_value2 bigint
    """,
    # One row per user; apps is formatted as "[a, b]" and dates is a JSON array of day keys.
    "user_histories": """
        user_id string, apps string, dates string, impressions bigint, installs bigint
    """,
    # User interaction events from playable ads. Rows with the same event_id are exact duplicates.
    "product_events": """
        event_id bigint, dst string, session_id string, ts timestamp_ntz,
        received_at timestamp_ntz, event_name string, properties map<string, string>
    """,
    # One app store listing per app.
    "app_catalog": """
        app_bundle_id string, operating_system string, app_name string, genre_code int,
        description string
    """,
    # Scraped app store chart pages.
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    # An archive of vendor CSV files, one row per text line.
    "user_file_lines": "file_name string, line_no bigint, line_text string",
    # Raw RFC 822 email messages.
    "mail_messages": "msg_id bigint, received_at timestamp_ntz, raw_message binary",
    # The running spreadsheet of partner metrics; ctr is a percentage.
    "partner_sheet": """
        region_name string, row_no bigint, report_date string, interaction_count bigint,
        click_count bigint, ctr double
    """,
    # Install rate priors for each feature value, in a "history" and a "recent" set.
    "model_priors": """
        campaign_id string, prior_set string, feature string, feature_value string,
        prior_mean double, prior_variance double
    """,
    # Published bid models, stored as the rows of four artifacts per run.
    "model_store": """
        model_id string, run_date date, artifact string, feature string, entry string,
        v1 double, v2 double
    """,
}

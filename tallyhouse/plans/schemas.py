"""Explicit schemas for the raw tables and their embedded JSON messages."""

_CDC_COLUMNS = "__ts_ms bigint, __file string, __pos string, __deleted string"

_INVITATION_COLUMNS = """
    invitation_id bigint, inviter_id bigint, invitee_id bigint, invite_time bigint,
    award decimal(10,2)
"""

UPLOAD_ENVELOPE_SCHEMA = """
    common struct<
        user_id string, platform string, app_name string, app_version string, device_id string>,
    event_list array<struct<event_time string, event_name string, tid string, event_value string>>
"""

SOURCE_SCHEMAS = {
    "ride_order_log": f"""
        id bigint, user_id bigint, driver_id bigint, city_id bigint, serv_type int,
        driver_serv_type int, status int, cancel_role int, cancel_reason string, start_name string,
        start_lat decimal(10,6), start_lng decimal(10,6), end_lat decimal(10,6),
        end_lng decimal(10,6), distance bigint, price decimal(10,2), tip decimal(10,2),
        surcharge decimal(10,2), insurance_price decimal(10,2), driver_price decimal(10,2),
        cancel_penalty decimal(10,2), create_time bigint, take_time bigint, wait_time bigint,
        pickup_time bigint, arrive_time bigint, finish_time bigint, cancel_time bigint,
        pay_mode int, pay_status int, pay_amount decimal(10,2), coupon_amount decimal(10,2),
        score int, updated_at string, {_CDC_COLUMNS}, landed_hour timestamp_ntz
    """,
    "user_log": f"""
        user_id bigint, mobile string, full_name string, user_role string, kyc_level int,
        state_name string, city_id bigint, is_white int, bd_id bigint, terminal_id string,
        pos_provider string, register_time timestamp_ntz, update_time timestamp_ntz, {_CDC_COLUMNS}
    """,
    "driver_snapshots": """
        driver_id bigint, dt date, city_id bigint, serv_type int, team_name string, line_id bigint,
        serv_mode int, serv_status int, online_slots array<string>, signup_channel string,
        promoter_phone string, signup_time bigint, documents_time bigint, training_time bigint,
        register_time bigint, balance decimal(10,2), plan_amount decimal(10,2), plan_count int,
        plan_paid int, vehicle_sn string, vehicle_status int, depot_city_id bigint,
        claimed_time bigint
    """,
    "driver_pings": """
        driver_id bigint, ping_time bigint, order_id bigint, lat decimal(10,6), lng decimal(10,6),
        serv_mode int
    """,
    "server_log": "logged_at timestamp_ntz, event_name string, event_values string",
    "app_uploads": f"received_at timestamp_ntz, ip string, {UPLOAD_ENVELOPE_SCHEMA}",
    "wallet_records": """
        order_no string, record_type string, originator_id bigint, originator_type string,
        affiliate_id bigint, affiliate_type string, amount bigint, fee_amount bigint,
        order_status string, scenario string, provider string, terminal_id string,
        card_no_encrypted string, response_code string, savings_type string,
        create_time timestamp_ntz, update_time timestamp_ntz
    """,
    "shop_orders": """
        order_id bigint, shop_id bigint, user_id bigint, city_id bigint, lat double, lng double,
        order_status int, pay_status tinyint, refund_status tinyint, cancel_from string,
        amount decimal(10,2), coupon_amount decimal(10,2), create_time bigint, pay_time bigint,
        accept_time bigint, complete_time bigint, score int, remark string
    """,
    "loan_orders": """
        order_id bigint, user_id bigint, store_name string, product_category int, terms int,
        loan_amount bigint, order_status int,
        audits array<struct<audit_type int, create_time timestamp_ntz, update_time timestamp_ntz>>,
        create_time timestamp_ntz, pay_time timestamp_ntz, loan_time timestamp_ntz
    """,
    "loan_instalments": """
        id bigint, order_id bigint, current_period int, repayment_status int,
        month_total_amount bigint, real_total_amount bigint, repayment_time timestamp_ntz,
        real_repayment_time timestamp_ntz, create_time timestamp_ntz, update_time timestamp_ntz
    """,
    "staff_snapshots": """
        staff_id bigint, dt date, leader_id bigint, job_level int, staff_name string, mobile string
    """,
    "cities": """
        city_id bigint, city_name string, country_code string, utc_offset int, serv_types string,
        driver_rules string,
        fences array<struct<
            area_id bigint, area_name string, bd_id bigint,
            points array<struct<lat double, lng double>>>>
    """,
    "account_balances": """
        account_id bigint, dt date, user_id bigint, account_type string, balance bigint
    """,
    "merchant_bonuses": """
        bonus_id bigint, merchant_id bigint, user_id bigint, amount bigint, used_amount bigint,
        create_time timestamp_ntz
    """,
    "user_invitations": _INVITATION_COLUMNS,
    "driver_invitations": f"{_INVITATION_COLUMNS}, is_void int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """
        l_orderkey bigint, l_suppkey bigint, l_extendedprice double, l_returnflag string,
        l_linestatus string
    """,
    "supplier": "s_suppkey bigint, s_name string",
}

# Maps each table that receives daily appends to its arrival time column.
ARRIVAL_TIME_COLUMNS = {
    "ride_order_log": "landed_hour",
    "server_log": "logged_at",
    "app_uploads": "received_at",
    "driver_pings": "ping_time",
    "driver_snapshots": "dt",
    "wallet_records": "update_time",
    "user_log": "update_time",
    "account_balances": "dt",
    "staff_snapshots": "dt",
}

MESSAGE_SCHEMAS = {
    "app_install": "device_id string, media_source string",
    "business_document": """
        _id struct<`$oid` string>, linked_users array<struct<`$oid` string>>,
        logo struct<`$binary` string>, instant_settlement boolean,
        pos_transaction_limit struct<value string, floatValue double, currency string>
    """,
    "coupon_change": "coupon_id bigint, city_id bigint, amount decimal(20,2), status string",
    "driver_adjustment": "driver_id bigint, amount decimal(20,2), amount_reason bigint",
    "order_risk_tags": "order_id bigint, tag_ids array<string>",
    "relayed_upload": "type string, msg string",
    "weather_reading": "city string, weather string",
}

# ``is_multiple`` arrives as a boolean or a string, so it is read as a string to accept both.
DISPATCH_SCHEMA = """
    order_id bigint, city_id bigint, round bigint, driver_id bigint, driver_ids array<bigint>,
    distance bigint, distances array<bigint>, success bigint, reason string, is_multiple string,
    order_list array<bigint>
"""

"""Clickstream processing, from raw web tracker logs to a star schema of daily statistics.

Events keep the tracker's short field names: ``s_time`` is the server time in epoch milliseconds, ``en`` the
event type, ``pl`` the platform, ``u_ud`` the visitor id, ``u_mid`` the member id and ``u_sd`` the session id.
"""

"""A synthetic study dataset small enough to compute every zone's expected rows by hand."""

from tests.tables import customer, add_landed_at

ANN_OUTDATED = customer("  Ann@Example.com ", "SN-1", 1655564444103, updated=100)
ANN = customer("ann@example.com", "SN-1", 1655564444103, updated=200)
ANN_SECOND_DEVICE = customer("ANN@EXAMPLE.COM", "SN-2", 1655564444104, updated=300)
BOB_NULL_CONSENT = customer("bob@example.com", "SN-3", None)
CAT_DECLINED = customer("cat@example.com", "SN-4", 0)
DAN_NO_READINGS = customer("dan@example.com", "SN-5", 1)
NO_EMAIL = customer(None, "SN-6", 5)
EVE_WITH_TAB = customer("\teve@example.com", "SN-7", 7)
FAY_NO_SERIAL = customer("fay@example.com", None, 9)
GUS_SUPERSEDED_BY_FAY = customer("gus@example.com", None, 8)
HAL_LOWER_CASE_SERIAL = customer("hal@example.com", "sn-1", 6)


def motion(user: str | None, timestamp: int, axis_value: float) -> tuple:
    return user, timestamp, axis_value, axis_value, axis_value


def fused(
    timestamp: str, serial: str, distance: float, username: str, axis_value: float
) -> tuple:
    return (
        timestamp,
        serial,
        distance,
        f"{username}@example.com",
        timestamp,
        axis_value,
        axis_value,
        axis_value,
    )


EXPECTED_ZONES = {
    "customer_trusted": [
        ANN,
        ANN_SECOND_DEVICE,
        DAN_NO_READINGS,
        NO_EMAIL,
        EVE_WITH_TAB,
        FAY_NO_SERIAL,
        HAL_LOWER_CASE_SERIAL,
    ],
    "accelerometer_trusted": [
        motion("ann@example.com", 1000, 1.0),
        motion("ann@example.com", 1000, 2.0),
        motion("ann@example.com", 2000, 3.0),
        motion("ann@example.com", 2000, 3.0),
        motion("fay@example.com", 3000, 7.0),
        motion("hal@example.com", 1000, 8.0),
    ],
    "customer_curated": [
        customer("ann@example.com", "SN-2", 1655564444104, updated=300),
        FAY_NO_SERIAL,
        HAL_LOWER_CASE_SERIAL,
    ],
    "step_trainer_trusted": [
        ("1000", "sn-2", 10.0),
        (" 1000 ", "sn-2", 11.0),
        ("2000", "sn-1", 12.0),
        ("9000", "sn-2", 14.0),
    ],
    "machine_learning_curated": [
        fused("1000", "sn-2", 10.0, "ann", 1.0),
        fused("1000", "sn-2", 10.0, "ann", 2.0),
        fused("1000", "sn-2", 10.0, "hal", 8.0),
        fused("1000", "sn-2", 11.0, "ann", 1.0),
        fused("1000", "sn-2", 11.0, "ann", 2.0),
        fused("1000", "sn-2", 11.0, "hal", 8.0),
        fused("2000", "sn-1", 12.0, "ann", 3.0),
        fused("2000", "sn-1", 12.0, "ann", 3.0),
    ],
}

TABLES = {
    "customer_landing": add_landed_at(
        [
            ANN_OUTDATED,
            BOB_NULL_CONSENT,
            CAT_DECLINED,
            GUS_SUPERSEDED_BY_FAY,
            *EXPECTED_ZONES["customer_trusted"],
        ]
    ),
    # Bob grants consent, Dan updates his name, Hal withdraws consent, and a stale withdrawal for Ann arrives late.
    "customer_updates": add_landed_at(
        [
            customer("bob@example.com", "SN-3", 400, updated=400),
            customer("dan@example.com", "SN-5", 1, updated=400, name="Dan"),
            customer("hal@example.com", "sn-1", 0, updated=400),
            customer("ann@example.com", "SN-2", None, updated=250),
        ]
    ),
    "accelerometer_landing": add_landed_at(
        [
            motion("ann@example.com", 1000, 1.0),
            motion(" ANN@example.com", 1000, 2.0),
            motion("ann@example.com", 2000, 3.0),
            motion("ann@example.com", 2000, 3.0),
            motion("bob@example.com", 1000, 4.0),
            motion("cat@example.com", 1000, 5.0),
            motion("eve@example.com", 1000, 6.0),
            motion("fay@example.com", 3000, 7.0),
            motion("hal@example.com", 1000, 8.0),
            motion(None, 1000, 9.0),
        ]
    ),
    "step_trainer_landing": add_landed_at(
        [
            ("1000", "SN-2", 10.0),
            (" 1000 ", "sn-2 ", 11.0),
            ("2000", "SN-1", 12.0),
            ("3000", "SN-3", 13.0),
            ("9000", "SN-2", 14.0),
            ("1000", None, 15.0),
        ]
    ),
}
